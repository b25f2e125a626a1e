WITH a AS (SELECT DISTINCT * FROM appointments)
SELECT id_cita, CAST(abs(date_diff('day', fecha_programacion, fecha_cita)) AS INTEGER) AS difference_in_dates FROM a
