-- uses: name_phonetic_match
SELECT *, count(*) OVER (PARTITION BY name_str_mri) AS group_size FROM name_phonetic_match
