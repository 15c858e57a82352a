-- The questions that have all three names, with those names normalized and the ids of their nodes.
SELECT *,
    lower(trim(regexp_replace(domain, '[[:space:]]+', ' ', 'g'), ' ')) AS normalized_domain,
    lower(trim(regexp_replace(topic, '[[:space:]]+', ' ', 'g'), ' ')) AS normalized_topic,
    lower(trim(regexp_replace(subtopic, '[[:space:]]+', ' ', 'g'), ' ')) AS normalized_subtopic,
    sha256(concat_ws('||', 'domain', normalized_domain)) AS domain_node,
    sha256(concat_ws('||', 'topic', normalized_domain, normalized_topic)) AS topic_node,
    sha256(concat_ws('||', 'subtopic', normalized_domain, normalized_topic, normalized_subtopic)) AS subtopic_node
FROM silver_question_bank
WHERE domain IS NOT NULL AND topic IS NOT NULL AND subtopic IS NOT NULL
