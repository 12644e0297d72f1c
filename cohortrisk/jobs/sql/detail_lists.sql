WITH entries AS (
    SELECT primaryid, row_id,
           unnest(['drugname', 'role_cod', 'route', 'dose_vbm']) AS field,
           unnest([named.drugname, role_cod, route, dose_vbm]) AS entry
    FROM drug_values JOIN normalize_drug_names AS named USING (row_id)
    UNION ALL
    SELECT primaryid, row_id, 'pt', pt FROM reac_values
    UNION ALL
    SELECT primaryid, row_id, 'outc_cod', outc_cod FROM outc_values
), firsts AS (
    SELECT primaryid, field, entry, min(row_id) AS first_row
    FROM entries
    WHERE primaryid IS NOT NULL
    GROUP BY ALL
), lists AS (
    SELECT primaryid, field, coalesce(string_agg(entry, ', ' ORDER BY first_row), '') AS joined
    FROM firsts
    GROUP BY ALL
)
SELECT primaryid,
       max(joined) FILTER (field = 'drugname') AS drugname,
       max(joined) FILTER (field = 'role_cod') AS role_cod,
       max(joined) FILTER (field = 'route') AS route,
       max(joined) FILTER (field = 'dose_vbm') AS dose_vbm,
       max(joined) FILTER (field = 'pt') AS pt,
       max(joined) FILTER (field = 'outc_cod') AS outc_cod
FROM lists
GROUP BY primaryid
