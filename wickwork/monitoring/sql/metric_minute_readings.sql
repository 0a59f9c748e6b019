SELECT
    site, job, instance, metric,
    labels.topic, labels.partition_no, labels.consumergroup, labels.run_id, labels.area, labels.gc,
    labels.metric AS label_metric,
    tick,
    arg_max(reading, ts) AS reading,
    count(*) AS samples
FROM ${usable_samples}
GROUP BY site, job, instance, metric, labels, tick
