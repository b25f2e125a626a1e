SELECT DISTINCT codigo_cliente, CAST((telefono1 IS NOT NULL)::INT + (telefono2 IS NOT NULL)::INT AS INTEGER) AS cant_telef FROM patients
