SELECT DISTINCT * FROM appointments WHERE id_paciente IS NOT NULL AND fecha_cita IS NOT NULL
