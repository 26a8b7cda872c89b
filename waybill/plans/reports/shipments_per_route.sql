SELECT route_id, count(*) AS total_shipments FROM shipments GROUP BY ALL
