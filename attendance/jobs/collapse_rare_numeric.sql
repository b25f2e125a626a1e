WITH a AS (SELECT DISTINCT * FROM appointments),
w AS (SELECT * FROM a WHERE id_paciente IS NOT NULL AND fecha_cita BETWEEN DATE '2024-09-10' AND DATE '2025-09-11'),
nt AS (SELECT DISTINCT n_solic, nota FROM booking_notes),
x AS (
  SELECT w.*, nt.nota,
    CASE WHEN contains(lower(nt.nota), 'prev') OR contains(lower(nt.nota), 'chequeo') OR contains(lower(nt.nota), '*eps*')
         THEN 'PREVENTIVO' ELSE 'AMBULATORIO' END AS tipo_cita,
    CASE WHEN w.fecha_cita = w.fecha_programacion THEN 'ESPONT' ELSE 'AMB' END AS tipo_cita_2,
    CAST(row_number() OVER (PARTITION BY w.id_paciente ORDER BY w.fecha_cita DESC, w.hora_cita ASC NULLS LAST, w.id_cita ASC) AS INTEGER) AS enu
  FROM w LEFT JOIN nt ON nt.n_solic = w.id_cita),
xe AS (SELECT *, (tipo_cita = 'AMBULATORIO' AND canal IS DISTINCT FROM 'Espontaneo' AND tipo_cita_2 = 'AMB') AS eligible FROM x),
el AS (SELECT * FROM xe WHERE eligible),
ult AS (SELECT id_paciente, fecha_cita AS ult_fecha FROM el WHERE enu = 1),
att AS (SELECT el.*, ult.ult_fecha, CAST(abs(date_diff('day', el.fecha_cita, ult.ult_fecha)) AS INTEGER) AS dif_dias
        FROM el LEFT JOIN ult USING (id_paciente)),
cohort AS (SELECT * FROM att WHERE enu = 1 AND fecha_cita = DATE '2025-09-11'),
extras AS (SELECT * FROM att WHERE enu <> 1 AND fecha_cita = DATE '2025-09-11' AND dif_dias = 0),
hist AS (SELECT *, CAST(row_number() OVER (PARTITION BY id_paciente ORDER BY enu) AS INTEGER) AS cont
         FROM att WHERE enu <> 1 AND dif_dias BETWEEN 1 AND 365),
pt AS (SELECT DISTINCT * FROM patients),
contacts AS (SELECT codigo_cliente, trim(nombre, ' ') || ' ' || trim(apellido1, ' ') AS nombre, telefono1, telefono2,
             codigo1 AS dni, CAST((telefono1 IS NOT NULL)::INT + (telefono2 IS NOT NULL)::INT AS INTEGER) AS cant_telef FROM pt),
st AS (SELECT DISTINCT codigo_personal, nombre_corto FROM staff),
tot AS (SELECT id_paciente, count(*) AS prior_app, count(*) FILTER (WHERE no_show = 'SI') AS prior_noshow FROM hist GROUP BY id_paciente),
rec AS (SELECT id_paciente, count(*) FILTER (WHERE cont <= 5 AND no_show = 'SI') AS app5,
               count(*) FILTER (WHERE cont <= 4 AND no_show = 'SI') AS miss4 FROM hist GROUP BY id_paciente),
ext AS (SELECT id_paciente, count(*) AS cant_adic FROM extras GROUP BY id_paciente),
canc AS (SELECT * FROM cancellations WHERE fecha BETWEEN DATE '2024-09-10' AND DATE '2025-09-11'),
cc AS (SELECT * FROM canc WHERE codigo_cliente IS NOT NULL AND fecha_emision IS NOT NULL AND fecha IS NOT NULL AND fecha_anul IS NOT NULL),
cw AS (SELECT cc.codigo_cliente AS id_paciente, cc.fecha_emision, cc.fecha, cc.fecha_anul, c.fecha_cita
       FROM cc JOIN cohort c ON c.id_paciente = cc.codigo_cliente AND abs(date_diff('day', cc.fecha, c.fecha_cita)) <= 365),
pa AS (SELECT id_paciente, count(*) AS prior_anull FROM cw GROUP BY id_paciente),
pf AS (
  SELECT c.id_paciente, c.id_cita, c.fecha_cita, c.hora_cita,
    coalesce(ext.cant_adic, 0) AS cant_adic, coalesce(rec.app5, 0) AS app5_noshow,
    coalesce(tot.prior_app, 0) AS prior_app, coalesce(tot.prior_noshow, 0) AS prior_noshow,
    CASE WHEN coalesce(tot.prior_noshow, 0) > 0 THEN round_even(tot.prior_noshow / tot.prior_app * 100, 0) / 100 ELSE 0.0 END AS ind_noshow,
    coalesce(tot.prior_app, 0) - coalesce(tot.prior_noshow, 0) AS prior_asistencias,
    CAST(CASE WHEN coalesce(tot.prior_app, 0) = 0 THEN 1 ELSE 0 END AS INTEGER) AS new_patient,
    CAST(coalesce(ct.cant_telef, 0) AS INTEGER) AS cant_telef, coalesce(pa.prior_anull, 0) AS prior_anull,
    CAST(CASE WHEN rec.miss4 >= 2 THEN 1 ELSE 0 END AS INTEGER) AS app4_noshow
  FROM cohort c LEFT JOIN ext USING (id_paciente) LEFT JOIN tot USING (id_paciente) LEFT JOIN rec USING (id_paciente)
  LEFT JOIN pa USING (id_paciente) LEFT JOIN contacts ct ON ct.codigo_cliente = c.id_paciente),
fr AS (
  SELECT pf.*, c.edad, c.sexo, c.id_medico, c.duracion_cita, c.codigo_ecivil, c.codigo_profesion, c.fecha_programacion,
    c.hora_programacion, c.no_show,
    CASE WHEN c.canal IN ('[Sin Descripción]', '#VALUE!') THEN NULL ELSE c.canal END AS canal,
    CASE WHEN c.especialidad_medica IN ('[Sin Descripción]', '#VALUE!') THEN NULL ELSE c.especialidad_medica END AS especialidad_medica,
    CASE WHEN c.ubicacion IN ('[Sin Descripción]', '#VALUE!') THEN NULL ELSE c.ubicacion END AS ubicacion,
    CASE WHEN c.garante IN ('[Sin Descripción]', '#VALUE!') THEN NULL ELSE c.garante END AS garante,
    CASE WHEN c.distrito IN ('[Sin Descripción]', '#VALUE!') THEN NULL ELSE c.distrito END AS distrito,
    ['Lunes','Martes','Miercoles','Jueves','Viernes','Sabado','Domingo'][isodow(c.fecha_cita)] AS cita_day_of_week,
    CAST(month(c.fecha_cita) AS INTEGER) AS cita_month, CAST(day(c.fecha_cita) AS INTEGER) AS cita_day,
    CASE WHEN c.no_show = 'SI' THEN 1 ELSE 0 END AS no_show_binary
  FROM pf JOIN cohort c USING (id_paciente)),
thr AS (SELECT count(*) AS n, avg(no_show_binary) AS rate, 42.9 / avg(no_show_binary) AS threshold FROM fr),
freq AS (
  SELECT col AS "column", val AS value, count(*) AS n FROM (
    SELECT 'especialidad_medica' AS col, especialidad_medica AS val FROM fr UNION ALL
    SELECT 'garante', garante FROM fr UNION ALL SELECT 'distrito', distrito FROM fr UNION ALL
    SELECT 'ubicacion', ubicacion FROM fr UNION ALL SELECT 'canal', canal FROM fr UNION ALL
    SELECT 'cita_day_of_week', cita_day_of_week FROM fr UNION ALL
    SELECT 'sexo', CAST(sexo AS VARCHAR) FROM fr UNION ALL SELECT 'id_medico', CAST(id_medico AS VARCHAR) FROM fr UNION ALL
    SELECT 'new_patient', CAST(new_patient AS VARCHAR) FROM fr UNION ALL SELECT 'cita_month', CAST(cita_month AS VARCHAR) FROM fr UNION ALL
    SELECT 'cita_day', CAST(cita_day AS VARCHAR) FROM fr) u
  WHERE val IS NOT NULL GROUP BY col, val),
keep AS (SELECT "column", value FROM freq, thr WHERE freq.n >= thr.threshold),
coll AS (SELECT fr.id_paciente, CASE WHEN fr.especialidad_medica IS NULL THEN NULL WHEN EXISTS (SELECT 1 FROM keep k WHERE k."column" = 'especialidad_medica' AND k.value = fr.especialidad_medica) THEN fr.especialidad_medica ELSE 'not_enough' END AS especialidad_medica, CASE WHEN fr.garante IS NULL THEN NULL WHEN EXISTS (SELECT 1 FROM keep k WHERE k."column" = 'garante' AND k.value = fr.garante) THEN fr.garante ELSE 'not_enough' END AS garante, CASE WHEN fr.distrito IS NULL THEN NULL WHEN EXISTS (SELECT 1 FROM keep k WHERE k."column" = 'distrito' AND k.value = fr.distrito) THEN fr.distrito ELSE 'not_enough' END AS distrito, CASE WHEN fr.ubicacion IS NULL THEN NULL WHEN EXISTS (SELECT 1 FROM keep k WHERE k."column" = 'ubicacion' AND k.value = fr.ubicacion) THEN fr.ubicacion ELSE 'not_enough' END AS ubicacion, CASE WHEN fr.canal IS NULL THEN NULL WHEN EXISTS (SELECT 1 FROM keep k WHERE k."column" = 'canal' AND k.value = fr.canal) THEN fr.canal ELSE 'not_enough' END AS canal, CASE WHEN fr.cita_day_of_week IS NULL THEN NULL WHEN EXISTS (SELECT 1 FROM keep k WHERE k."column" = 'cita_day_of_week' AND k.value = fr.cita_day_of_week) THEN fr.cita_day_of_week ELSE 'not_enough' END AS cita_day_of_week, CASE WHEN fr.sexo IS NULL THEN NULL WHEN EXISTS (SELECT 1 FROM keep k WHERE k."column" = 'sexo' AND k.value = CAST(fr.sexo AS VARCHAR)) THEN CAST(fr.sexo AS DOUBLE) ELSE 0.0001 END AS sexo, CASE WHEN fr.id_medico IS NULL THEN NULL WHEN EXISTS (SELECT 1 FROM keep k WHERE k."column" = 'id_medico' AND k.value = CAST(fr.id_medico AS VARCHAR)) THEN CAST(fr.id_medico AS DOUBLE) ELSE 0.0001 END AS id_medico, CASE WHEN fr.new_patient IS NULL THEN NULL WHEN EXISTS (SELECT 1 FROM keep k WHERE k."column" = 'new_patient' AND k.value = CAST(fr.new_patient AS VARCHAR)) THEN CAST(fr.new_patient AS DOUBLE) ELSE 0.0001 END AS new_patient, CASE WHEN fr.cita_month IS NULL THEN NULL WHEN EXISTS (SELECT 1 FROM keep k WHERE k."column" = 'cita_month' AND k.value = CAST(fr.cita_month AS VARCHAR)) THEN CAST(fr.cita_month AS DOUBLE) ELSE 0.0001 END AS cita_month, CASE WHEN fr.cita_day IS NULL THEN NULL WHEN EXISTS (SELECT 1 FROM keep k WHERE k."column" = 'cita_day' AND k.value = CAST(fr.cita_day AS VARCHAR)) THEN CAST(fr.cita_day AS DOUBLE) ELSE 0.0001 END AS cita_day FROM fr)
SELECT id_paciente, sexo, id_medico, new_patient, cita_month, cita_day FROM coll
