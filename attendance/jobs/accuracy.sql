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
cut AS (SELECT corte FROM score_cutoff WHERE _c0 = 0),
sc AS (
  SELECT pf.id_paciente, pf.ind_noshow AS regress, CASE WHEN pf.ind_noshow < cut.corte THEN 0 ELSE 1 END AS pred_target,
    CASE WHEN c.no_show = 'SI' THEN 1 ELSE 0 END AS no_show_binary, pf.app4_noshow
  FROM pf JOIN cohort c USING (id_paciente), cut),
cm AS (SELECT g.a AS actual, g.p AS predicted, count(sc.id_paciente) AS n
       FROM (SELECT * FROM (VALUES (0,0),(0,1),(1,0),(1,1)) v(a, p)) g
       LEFT JOIN sc ON sc.no_show_binary = g.a AND sc.pred_target = g.p GROUP BY g.a, g.p)
SELECT round_even(avg(CASE WHEN no_show_binary = pred_target THEN 1.0 ELSE 0.0 END) * 100, 1) AS accuracy FROM sc
