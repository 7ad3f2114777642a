"""Sources: topic tables and replays, Kafka, MQTT and socket streams."""
