WITH e AS (SELECT DISTINCT * FROM appointment_exports),
p AS (
  SELECT *,
    coalesce(try_strptime(fecha_cita, '%d/%m/%Y %H:%M'), try_strptime(fecha_cita, '%Y-%m-%d')) AS slot_day,
    coalesce(try_strptime(hora_cita, '%d/%m/%Y %H:%M'), try_strptime(hora_cita, '%Y-%m-%d')) AS slot_time,
    coalesce(try_strptime(fecha_programacion, '%d/%m/%Y %H:%M'), try_strptime(fecha_programacion, '%Y-%m-%d')) AS booked_day,
    coalesce(try_strptime(hora_programacion, '%d/%m/%Y %H:%M'), try_strptime(hora_programacion, '%Y-%m-%d')) AS booked_time
  FROM e)
SELECT 'main' AS source, a.* FROM (
  SELECT DISTINCT id_cita, id_paciente, fecha_cita, hora_cita, fecha_programacion, hora_programacion, canal, no_show, edad, sexo, id_medico,
    duracion_cita, especialidad_medica, ubicacion, codigo_ecivil, codigo_profesion, garante, distrito
  FROM appointments) a
WHERE id_paciente IS NOT NULL AND fecha_cita IS NOT NULL
UNION ALL
SELECT 'site', id_cita, id_paciente, CAST(slot_day AS DATE), CAST(hour(slot_time) * 3600 + minute(slot_time) * 60 AS INTEGER),
  CAST(booked_day AS DATE), CAST(hour(booked_time) * 3600 + minute(booked_time) * 60 AS INTEGER), canal, no_show, edad, sexo,
  CAST(id_medico AS BIGINT), duracion_cita, especialidad_medica, ubicacion, codigo_ecivil, codigo_profesion, garante, distrito
FROM p
WHERE id_paciente IS NOT NULL AND slot_day IS NOT NULL AND (hora_cita IS NULL OR slot_time IS NOT NULL)
  AND (fecha_programacion IS NULL OR booked_day IS NOT NULL) AND (hora_programacion IS NULL OR booked_time IS NOT NULL)
  AND (id_medico IS NULL OR id_medico = floor(id_medico))
