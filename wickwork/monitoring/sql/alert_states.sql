SELECT *, 'job_stopped' AS rule_name, 'critical' AS severity FROM ${alert_job_stopped}
UNION ALL
SELECT *, 'latency_high', 'warning' FROM ${alert_latency_high}
UNION ALL
SELECT *, 'heap_high', 'warning' FROM ${alert_heap_high}
