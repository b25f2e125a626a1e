WITH a AS (SELECT DISTINCT * FROM appointments)
SELECT id_cita, CAST(fecha_cita AS TIMESTAMP) + to_seconds(hora_cita) AS slot_at FROM a
