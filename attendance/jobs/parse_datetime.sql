WITH e AS (SELECT DISTINCT * FROM appointment_exports)
SELECT id_cita, CAST(coalesce(try_strptime(fecha_cita, '%d/%m/%Y %H:%M'), try_strptime(fecha_cita, '%Y-%m-%d')) AS DATE) AS fecha_cita, CAST(hour(coalesce(try_strptime(hora_cita, '%d/%m/%Y %H:%M'), try_strptime(hora_cita, '%Y-%m-%d'))) * 3600 + minute(coalesce(try_strptime(hora_cita, '%d/%m/%Y %H:%M'), try_strptime(hora_cita, '%Y-%m-%d'))) * 60 + second(coalesce(try_strptime(hora_cita, '%d/%m/%Y %H:%M'), try_strptime(hora_cita, '%Y-%m-%d'))) AS INTEGER) AS hora_cita, CAST(coalesce(try_strptime(fecha_programacion, '%d/%m/%Y %H:%M'), try_strptime(fecha_programacion, '%Y-%m-%d')) AS DATE) AS fecha_programacion, CAST(hour(coalesce(try_strptime(hora_programacion, '%d/%m/%Y %H:%M'), try_strptime(hora_programacion, '%Y-%m-%d'))) * 3600 + minute(coalesce(try_strptime(hora_programacion, '%d/%m/%Y %H:%M'), try_strptime(hora_programacion, '%Y-%m-%d'))) * 60 + second(coalesce(try_strptime(hora_programacion, '%d/%m/%Y %H:%M'), try_strptime(hora_programacion, '%Y-%m-%d'))) AS INTEGER) AS hora_programacion FROM e
