"""Schemas of the flow record, the lookup table and the other inputs."""

from __future__ import annotations

from pyspark.sql import types as T

DECIMAL = T.DecimalType(38, 18)

# The 63 fields of a flow record, by JSON name, in declaration order, with
# their value types.  Names are the wire names: "@timestamp" and "@version"
# keep their "@", and "flow_ruration" is spelled so on the wire.
FLOW_FIELDS: list[tuple[str, T.DataType]] = [
    ("@timestamp", T.StringType()),
    ("host", T.StringType()),
    ("protocol_desc", T.StringType()),
    ("input_snmp_desc", T.StringType()),
    ("output_snmp_desc", T.StringType()),
    ("tos", T.StringType()),
    ("src_product_path", T.StringType()),
    ("src_isp", T.StringType()),
    ("src_asn", T.StringType()),
    ("dst_product_path", T.StringType()),
    ("dst_isp", T.StringType()),
    ("dst_asn", T.StringType()),
    ("qos_tag", T.StringType()),
    ("version", T.IntegerType()),
    ("flow_seq_num", T.LongType()),
    ("engine_type", T.IntegerType()),
    ("engine_id", T.IntegerType()),
    ("sampling_algorithm", T.IntegerType()),
    ("sampling_interval", T.IntegerType()),
    ("flow_records", T.IntegerType()),
    ("ipv4_src_addr", T.StringType()),
    ("ipv4_dst_addr", T.StringType()),
    ("ipv4_next_hop", T.StringType()),
    ("input_snmp", T.IntegerType()),
    ("output_snmp", T.IntegerType()),
    ("in_pkts", T.IntegerType()),
    ("in_bytes", T.IntegerType()),
    ("first_switched", T.StringType()),
    ("last_switched", T.StringType()),
    ("l4_src_port", T.IntegerType()),
    ("l4_dst_port", T.IntegerType()),
    ("tcp_flags", T.IntegerType()),
    ("protocol", T.IntegerType()),
    ("src_tos", T.IntegerType()),
    ("src_as", T.IntegerType()),
    ("dst_as", T.IntegerType()),
    ("src_mask", T.IntegerType()),
    ("dst_mask", T.IntegerType()),
    ("src_country_code2", T.StringType()),
    ("src_country_code3", T.StringType()),
    ("src_country_name", T.StringType()),
    ("src_city_name", T.StringType()),
    ("src_latitude", DECIMAL),
    ("src_longitude", DECIMAL),
    ("src_location", T.ArrayType(DECIMAL)),
    ("dst_country_code2", T.StringType()),
    ("dst_country_code3", T.StringType()),
    ("dst_country_name", T.StringType()),
    ("dst_city_name", T.StringType()),
    ("dst_latitude", DECIMAL),
    ("dst_longitude", DECIMAL),
    ("dst_location", T.ArrayType(DECIMAL)),
    ("src_area", T.StringType()),
    ("src_department", T.StringType()),
    ("src_product", T.StringType()),
    ("dst_area", T.StringType()),
    ("dst_department", T.StringType()),
    ("dst_product", T.StringType()),
    ("collected_delay", DECIMAL),
    ("flow_ruration", DECIMAL),
    ("flow_speed", DECIMAL),
    ("qos_check", T.StringType()),
    ("@version", T.StringType()),
]

FLOW_FIELD_NAMES = [name for name, _ in FLOW_FIELDS]
FLOW_TYPES = dict(FLOW_FIELDS)
INTEGER_FIELDS = [name for name, t in FLOW_FIELDS
                  if isinstance(t, (T.IntegerType, T.LongType))]
DECIMAL_FIELDS = [name for name, t in FLOW_FIELDS if isinstance(t, T.DecimalType)]
LOCATION_FIELDS = [name for name, t in FLOW_FIELDS if isinstance(t, T.ArrayType)]

# Fields that indexes store as typed columns beside each document, so that
# traffic reports filter and read them without parsing JSON.
SEARCH_FIELDS = ["host", "input_snmp", "in_bytes", "ipv4_src_addr", "ipv4_dst_addr"]

FLOW_SCHEMA = T.StructType([T.StructField(n, t) for n, t in FLOW_FIELDS])

# Raw messages as they arrive from the message bus.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("kafka_ts", T.TimestampType()),
])

MESSAGE_COORDINATES = ["topic", "kafka_partition", "msg_offset"]

LOOKUP_SCHEMA = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("pdb", T.StringType()),
])

TRIP_SCHEMA = T.StructType([
    T.StructField("departure", T.StringType()),
    T.StructField("arrival", T.StringType()),
])

PEOPLE_SCHEMA = T.StructType([
    T.StructField("age", T.LongType()),
    T.StructField("name", T.StringType()),
])
