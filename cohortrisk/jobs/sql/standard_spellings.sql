-- A name is cut into alternating runs of word and other characters, so an ampersand with a word
-- character on both sides is a run of its own that is neither first nor last.
WITH stated AS (
    SELECT DISTINCT unnest([drugname, prod_ai]) AS raw_name FROM drug_values
), cut AS (
    SELECT raw_name, regexp_extract_all(lower(raw_name), '[\pL\pN_]+|[^\pL\pN_]+') AS runs
    FROM stated
), joined AS (
    SELECT raw_name,
           array_to_string([CASE WHEN run = 'and' OR (run = '&' AND i > 1 AND i < len(runs))
                                 THEN ',' ELSE run END FOR run, i IN runs], '') AS name
    FROM cut
), spaced AS (
    SELECT raw_name,
           regexp_replace(translate(name, '/\', ',,'), '[\t-\r\x{85}\pZ]', ' ', 'g') AS name
    FROM joined
), stripped AS (
    SELECT raw_name, regexp_replace(name, '[^\pL\pN_ ,]', '', 'g') AS name FROM spaced
)
SELECT raw_name,
       trim(regexp_replace(replace(name, ',', ', '), ' +', ' ', 'g'), ' ') AS standard_name
FROM stripped
