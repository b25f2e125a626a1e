WITH a AS (SELECT DISTINCT * FROM appointments)
SELECT id_cita, CASE WHEN fecha_cita = fecha_programacion THEN 'ESPONT' ELSE 'AMB' END AS tipo_cita_2 FROM a
