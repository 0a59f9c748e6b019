WITH offered (site, label_name, label_value) AS (
    SELECT site, 'job', job FROM metric_samples WHERE metric = 'kafka_topic_partitions'
    UNION
    SELECT site, 'instance', instance FROM metric_samples WHERE metric = 'kafka_topic_partitions'
    UNION
    SELECT site, 'topic', labels.topic FROM metric_samples
    WHERE metric = 'kafka_topic_partition_current_offset'
        AND labels.topic NOT IN ('__consumer_offsets', '--kafka')
)
SELECT * FROM offered WHERE label_value != ''
