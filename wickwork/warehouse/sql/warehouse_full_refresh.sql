SELECT layer, model, row_count, control_sum, failed_checks
FROM ${model_summaries}
JOIN (
    SELECT model, count(*) FILTER (NOT passed) AS failed_checks
    FROM ${warehouse_quality_suite}
    GROUP BY model
) USING (model)
