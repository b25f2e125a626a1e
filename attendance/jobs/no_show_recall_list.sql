WITH a AS (
  SELECT *, row_number() OVER (PARTITION BY id_paciente ORDER BY fecha_cita DESC, hora_cita DESC NULLS LAST, id_cita DESC) AS place
  FROM (SELECT DISTINCT * FROM appointments) WHERE id_paciente IS NOT NULL AND fecha_cita IS NOT NULL),
p AS (SELECT DISTINCT * FROM patients)
SELECT a.id_paciente, a.id_cita, a.fecha_cita, CAST(date_diff('day', a.fecha_cita, DATE '2025-09-10') AS INTEGER) AS days_since,
  CASE WHEN a.especialidad_medica IN ('[Sin Descripción]', '#VALUE!') THEN NULL ELSE a.especialidad_medica END AS especialidad_medica,
  CASE WHEN a.ubicacion IN ('[Sin Descripción]', '#VALUE!') THEN NULL ELSE a.ubicacion END AS ubicacion,
  trim(p.nombre, ' ') || ' ' || trim(p.apellido1, ' ') AS nombre, p.telefono1, p.telefono2
FROM a LEFT JOIN p ON p.codigo_cliente = a.id_paciente
WHERE a.place = 1 AND a.no_show = 'SI' AND a.fecha_cita BETWEEN DATE '2025-09-10' - 365 AND DATE '2025-09-10'
