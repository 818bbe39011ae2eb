SELECT
    dl_file_timestamp, dl_file_prefix, dl_line_no, kind,
    regexp_replace(regexp_replace(entered, '[^0-9]', '', 'g'), '^(00999|999)', '0') AS number
FROM raw_contact UNPIVOT (entered FOR kind IN (mobile_no, daytime_phone, evening_phone))
WHERE length(number) = 11 AND number LIKE '0%' AND number <> '00000000000'
