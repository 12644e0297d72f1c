SELECT primaryid, pt, outc_cod, coalesce(regexp_matches(outc_cod, 'HO|OT'), false) AS has_event
FROM detail_lists
WHERE pt IS NOT NULL
