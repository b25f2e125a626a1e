WITH a AS (SELECT DISTINCT * FROM appointments)
SELECT id_cita, CASE WHEN hora_cita > 43200 THEN 1 ELSE 0 END AS pm_cita FROM a
