SELECT row_id, standard_name AS drugname
FROM drug_values LEFT JOIN standard_spellings ON raw_name = drugname
