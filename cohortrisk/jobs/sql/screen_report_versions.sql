SELECT row_id, event_dt, rept_dt, age_group, status FROM typed_versions
