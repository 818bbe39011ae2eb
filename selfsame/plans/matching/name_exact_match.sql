-- uses: addressed_names
SELECT * FROM addressed_names WHERE middle_names IS NOT NULL
