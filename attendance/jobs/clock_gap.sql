WITH a AS (SELECT DISTINCT * FROM appointments)
SELECT id_cita, abs(hora_cita - hora_programacion) / 3600.0 AS difference_in_hours, abs(hora_cita - hora_programacion) / 60.0 AS difference_in_minutes, CAST(abs(hora_cita - hora_programacion) AS INTEGER) AS difference_in_seconds FROM a
