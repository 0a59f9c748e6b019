WITH newest AS (
    SELECT * FROM ${usable_samples}
    WHERE metric = 'kafka_topic_partitions'
    QUALIFY ts = max(ts) OVER (PARTITION BY site, job, instance, labels)
)
SELECT site, instance, labels.topic, sum(reading) AS partition_count, max(ts) AS last_seen
FROM newest
GROUP BY ALL
