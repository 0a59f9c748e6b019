SELECT model, sum(failures)::BIGINT AS failures FROM ${warehouse_quality_suite} GROUP BY model
