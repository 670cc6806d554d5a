-- The pairs of levers with common bill lines.
-- uses: lever_hits
SELECT a.lever AS lever_a, b.lever AS lever_b, count(*) AS shared_lines, coalesce(sum(a.emissions_kg), 0) AS shared_kg,
       shared_kg * a.reduction_rate * b.reduction_rate AS overstated_kg
FROM lever_hits a
JOIN lever_hits b ON a.bill_row = b.bill_row AND a.lever < b.lever
GROUP BY a.lever, b.lever, a.reduction_rate, b.reduction_rate
