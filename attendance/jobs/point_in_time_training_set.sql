-- Recomputes every run date on its own from the rows known on that day.
WITH runs AS (
  SELECT d AS as_of, CAST(d + CASE WHEN isodow(d) = 6 THEN 2 ELSE 1 END AS DATE) AS target
  FROM (SELECT CAST(unnest(generate_series(DATE '2025-03-10', DATE '2025-09-09', INTERVAL 1 DAY)) AS DATE) AS d)),
nt AS (
  SELECT n_solic, bool_or(coalesce(contains(lower(nota), 'prev') OR contains(lower(nota), 'chequeo') OR contains(lower(nota), '*eps*'), FALSE)) AS preventive
  FROM booking_notes GROUP BY n_solic),
rec AS (SELECT DISTINCT id_cita, fecha_registro FROM outcome_records),
a AS (
  SELECT a.*, rec.fecha_registro,
    NOT coalesce(nt.preventive, FALSE) AND a.canal IS DISTINCT FROM 'Espontaneo' AND (a.fecha_cita = a.fecha_programacion) IS NOT TRUE AS eligible
  FROM (SELECT DISTINCT * FROM appointments WHERE id_paciente IS NOT NULL AND fecha_cita IS NOT NULL) a
  LEFT JOIN nt ON nt.n_solic = a.id_cita LEFT JOIN rec USING (id_cita)),
w AS (
  SELECT runs.as_of, runs.target, a.*,
    a.no_show = 'SI' AND a.fecha_registro <= runs.as_of AS known_miss,
    row_number() OVER (PARTITION BY runs.as_of, a.id_paciente ORDER BY a.fecha_cita DESC, a.hora_cita ASC NULLS LAST, a.id_cita) AS enu
  FROM runs JOIN a ON a.fecha_cita BETWEEN runs.as_of - 365 AND runs.target
    AND (a.fecha_programacion IS NULL OR a.fecha_programacion <= runs.as_of)),
cohort AS (SELECT * FROM w WHERE enu = 1 AND eligible AND fecha_cita = target),
extras AS (
  SELECT w.as_of, w.id_paciente, count(*) AS n FROM w WHERE enu > 1 AND eligible AND fecha_cita = target GROUP BY ALL),
numbered AS (
  SELECT w.as_of, w.id_paciente, w.known_miss, row_number() OVER (PARTITION BY w.as_of, w.id_paciente ORDER BY w.enu) AS cont
  FROM w WHERE enu > 1 AND eligible AND fecha_cita BETWEEN target - 365 AND target - 1),
hist AS (
  SELECT as_of, id_paciente, count(*) AS apps, count(*) FILTER (WHERE known_miss) AS misses,
    count(*) FILTER (WHERE known_miss AND cont <= 5) AS last5, count(*) FILTER (WHERE known_miss AND cont <= 4) AS last4
  FROM numbered GROUP BY ALL),
cancelled AS (
  SELECT runs.as_of, codigo_cliente AS id_paciente, count(*) AS n
  FROM runs JOIN cancellations c ON c.fecha BETWEEN greatest(runs.as_of - 365, runs.target - 365) AND runs.target AND c.fecha_anul <= runs.as_of
  WHERE c.fecha_emision IS NOT NULL GROUP BY ALL),
phones AS (
  SELECT DISTINCT codigo_cliente, CAST((telefono1 IS NOT NULL)::INT + (telefono2 IS NOT NULL)::INT AS INTEGER) AS n FROM patients)
SELECT c.as_of, c.id_paciente, c.id_cita, c.fecha_cita,
  coalesce(extras.n, 0) AS cant_adic, coalesce(hist.last5, 0) AS app5_noshow,
  coalesce(hist.apps, 0) AS prior_app, coalesce(hist.misses, 0) AS prior_noshow,
  CASE WHEN hist.misses > 0 THEN round_even(hist.misses / hist.apps * 100, 0) / 100 ELSE 0.0 END AS ind_noshow,
  coalesce(hist.apps - hist.misses, 0) AS prior_asistencias,
  CAST(CASE WHEN hist.apps > 0 THEN 0 ELSE 1 END AS INTEGER) AS new_patient,
  coalesce(phones.n, 0) AS cant_telef, coalesce(cancelled.n, 0) AS prior_anull,
  CAST(CASE WHEN hist.last4 >= 2 THEN 1 ELSE 0 END AS INTEGER) AS app4_noshow,
  CAST(CASE WHEN c.edad IN ('No disponible', '#VALUE!') THEN NULL ELSE c.edad END AS DOUBLE) AS edad,
  c.sexo, c.id_medico, c.duracion_cita, c.codigo_ecivil,
  CAST(CASE WHEN c.codigo_profesion = '#VALUE!' THEN NULL ELSE c.codigo_profesion END AS DOUBLE) AS codigo_profesion,
  CAST(abs(date_diff('day', c.fecha_cita, c.fecha_programacion)) AS INTEGER) AS difference_in_dates,
  abs(c.hora_cita - c.hora_programacion) / 3600.0 AS difference_in_hours,
  abs(c.hora_cita - c.hora_programacion) / 60.0 AS difference_in_minutes,
  abs(c.hora_cita - c.hora_programacion) AS difference_in_seconds,
  CAST(month(c.fecha_cita) AS INTEGER) AS cita_month, CAST(day(c.fecha_cita) AS INTEGER) AS cita_day,
  CAST(CASE WHEN c.hora_cita > 43200 THEN 1 ELSE 0 END AS INTEGER) AS pm_cita,
  CASE WHEN c.especialidad_medica IN ('[Sin Descripción]', '#VALUE!') THEN NULL ELSE c.especialidad_medica END AS especialidad_medica,
  CASE WHEN c.garante IN ('[Sin Descripción]', '#VALUE!') THEN NULL ELSE c.garante END AS garante,
  CASE WHEN c.distrito IN ('[Sin Descripción]', '#VALUE!') THEN NULL ELSE c.distrito END AS distrito,
  CASE WHEN c.ubicacion IN ('[Sin Descripción]', '#VALUE!') THEN NULL ELSE c.ubicacion END AS ubicacion,
  CASE WHEN c.canal IN ('[Sin Descripción]', '#VALUE!') THEN NULL ELSE c.canal END AS canal,
  ['Lunes', 'Martes', 'Miercoles', 'Jueves', 'Viernes', 'Sabado', 'Domingo'][isodow(c.fecha_cita)] AS cita_day_of_week,
  CAST(CASE WHEN c.no_show = 'SI' THEN 1 ELSE 0 END AS INTEGER) AS no_show_binary
FROM cohort c
LEFT JOIN extras USING (as_of, id_paciente) LEFT JOIN hist USING (as_of, id_paciente) LEFT JOIN cancelled USING (as_of, id_paciente)
LEFT JOIN phones ON phones.codigo_cliente = c.id_paciente
WHERE c.fecha_registro <= DATE '2025-09-10'
