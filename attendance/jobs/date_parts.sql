WITH a AS (SELECT DISTINCT * FROM appointments)
SELECT id_cita, CAST(year(fecha_cita) AS INTEGER) AS year_cita, CAST(month(fecha_cita) AS INTEGER) AS cita_month, CAST(day(fecha_cita) AS INTEGER) AS cita_day FROM a
