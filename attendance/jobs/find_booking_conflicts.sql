WITH a AS (
  SELECT DISTINCT id_cita, id_paciente, fecha_cita, hora_cita, duracion_cita,
    date_diff('day', DATE '1970-01-01', fecha_cita) * 86400 + hora_cita AS starts,
    date_diff('day', DATE '1970-01-01', fecha_cita) * 86400 + hora_cita + duracion_cita * 60 AS ends
  FROM appointments
  WHERE fecha_cita > DATE '2025-09-10' AND id_paciente IS NOT NULL AND hora_cita IS NOT NULL AND duracion_cita > 0)
SELECT a.id_cita, a.id_paciente, a.fecha_cita, a.hora_cita, a.duracion_cita, count(*) AS conflicts
FROM a JOIN a AS b ON a.id_paciente = b.id_paciente AND a.id_cita <> b.id_cita AND a.starts < b.ends AND b.starts < a.ends
GROUP BY ALL
