SELECT 'appointments_repeated_id' AS "check", (SELECT count(*) FROM (SELECT id_cita FROM appointments GROUP BY id_cita HAVING count(*) > 1)) AS n
UNION ALL SELECT 'appointments_null_patient', (SELECT count(DISTINCT id_cita) FROM appointments WHERE id_paciente IS NULL)
UNION ALL SELECT 'notes_repeated_id', (SELECT count(*) FROM (SELECT n_solic FROM booking_notes GROUP BY n_solic HAVING count(*) > 1))
UNION ALL SELECT 'patients_repeated_id', (SELECT count(*) FROM (SELECT codigo_cliente FROM patients GROUP BY codigo_cliente HAVING count(*) > 1))
UNION ALL SELECT 'staff_repeated_id', (SELECT count(*) FROM (SELECT codigo_personal FROM staff GROUP BY codigo_personal HAVING count(*) > 1))
UNION ALL SELECT 'appointments_unknown_patient', (SELECT count(DISTINCT id_paciente) FROM appointments WHERE id_paciente IS NOT NULL AND id_paciente NOT IN (SELECT codigo_cliente FROM patients))
UNION ALL SELECT 'appointments_unknown_doctor', (SELECT count(DISTINCT id_medico) FROM appointments WHERE id_medico IS NOT NULL AND id_medico NOT IN (SELECT codigo_personal FROM staff))
UNION ALL SELECT 'notes_unknown_booking', (SELECT count(DISTINCT n_solic) FROM booking_notes WHERE n_solic NOT IN (SELECT id_cita FROM appointments))
UNION ALL SELECT 'cancellations_unknown_patient', (SELECT count(DISTINCT codigo_cliente) FROM cancellations WHERE codigo_cliente NOT IN (SELECT codigo_cliente FROM patients))
