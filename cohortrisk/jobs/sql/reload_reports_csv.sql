SELECT reports.* REPLACE (
           CASE WHEN NOT list_contains(markers, drugname) THEN drugname END AS drugname,
           nullif(role_cod, '') AS role_cod, nullif(route, '') AS route,
           nullif(dose_vbm, '') AS dose_vbm, nullif(pt, '') AS pt, nullif(outc_cod, '') AS outc_cod)
FROM build_reports AS reports JOIN missing_markers ON true
