-- Every raw account with its four names cleaned.
SELECT * EXCLUDE (names), names[1] AS upr_title, names[2] AS upr_lname, names[3] AS upr_fname, names[4] AS upr_mname
FROM (
    SELECT *, [
        trim(translate(upper(replace(name, 'ß', 'ss')), ',.*''"/!', ' '), E' \t\n\f\r' || chr(11))
        FOR name IN [title, last_name, first_name, middle_names]
    ] AS names
    FROM raw_account
)
