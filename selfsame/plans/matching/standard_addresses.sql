-- Every raw address in its standard form. DuckDB does not upper-case ß to SS by itself.
SELECT
    dl_file_timestamp, dl_file_prefix, dl_line_no, dl_filename, user_id,
    concat(addr_line1, ' ', addr_line2, ' ', addr_line3, ' ', addr_line4, ' ', addr_line5, ' ', addr_line6)
        AS orig_addr_lines,
    upper(replace(trim(orig_addr_lines, ' '), 'ß', 'ss')) AS upper_lines,
    trim(translate(upper_lines, ',.*''"/!', ' '), E' \t\n\f\r' || chr(11)) AS std_addr_lines,
    addr_locality_code AS orig_post_code,
    upper(replace(trim(regexp_replace(orig_post_code, ' +', ' ', 'g'), ' '), 'ß', 'ss')) AS std_post_code
FROM raw_location
