-- Messages of the two flow topics, key dropped.
SELECT topic, kafka_partition, msg_offset, value FROM flow_messages
WHERE topic IN ('flow-export-east', 'flow-export-west')
