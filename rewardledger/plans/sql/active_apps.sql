SELECT DISTINCT date, digital_service_id FROM transfers WHERE digital_service_id IS NOT NULL
