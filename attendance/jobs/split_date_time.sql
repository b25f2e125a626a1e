WITH a AS (SELECT DISTINCT * FROM appointments)
SELECT id_cita, fecha_cita, CASE WHEN hora_cita IS NULL THEN NULL ELSE lpad(CAST(hora_cita // 3600 AS VARCHAR), 2, '0') || ':' || lpad(CAST((hora_cita % 3600) // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(hora_cita % 60 AS VARCHAR), 2, '0') END AS hora_cita FROM a
