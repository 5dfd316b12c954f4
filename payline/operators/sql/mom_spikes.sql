-- mom_spikes (DuckDB).
-- include: paid_facts
-- include: anomaly_parts
SELECT * FROM spikes
