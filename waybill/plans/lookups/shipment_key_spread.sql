SELECT shipment_id % 97 AS remainder, count(*) AS row_count FROM shipments GROUP BY ALL
