SELECT normalized_topic_name, min(topic_key) AS topic_key FROM dim_topic WHERE taxonomy_level != 'domain' GROUP BY ALL
