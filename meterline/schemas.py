"""Schemas and key columns of the stored tables."""

SERIES_KEYS = ("device_id", "signal_name")
TOPIC_PARTITION = ("topic", "msg_partition")
RECORD_ID = (*TOPIC_PARTITION, "msg_offset")
TIME_FIELDS = ("t_measurement", "t_report")
READING_FIELDS = (*TIME_FIELDS, *SERIES_KEYS, "value")

IMPORT_SIGNAL = "energy import"
EXPORT_SIGNAL = "energy export"

# The fields of a meter's JSON payload and their types.
PAYLOAD_TYPES = {
    "t_measurement": "double",
    "t_report": "double",
    "device_id": "string",
    "signal_name": "string",
    "value": "float",
}

RECORDS_SCHEMA = (
    "msg_key binary, msg_value binary, topic string, msg_partition int, msg_offset bigint, "
    "msg_timestamp timestamp, msg_timestamp_type int"
)
READINGS_SCHEMA = "t_measurement string, t_report string, device_id string, signal_name string, value float"
RANGE_RULES_SCHEMA = "device_id string, signal_name string, low double, high double, fill_strategy string"
UPLOADS_SCHEMA = (
    "file_id bigint, file_format string, received_at timestamp, file_text string"
)
RUN_LOG_SCHEMA = "log_timestamp timestamp, log_level string, message string"
INSPECTIONS_SCHEMA = (
    "inspection_id bigint, device_id string, inspected_at timestamp, faulty boolean"
)
