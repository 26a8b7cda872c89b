SELECT shipment_id, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS received
FROM shipments LEFT JOIN payments USING (shipment_id)
GROUP BY ALL
