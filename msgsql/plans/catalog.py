"""Every named job of the library: name -> function of (session, capture folder)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from msgsql.plans import activity, conformance, delivery, http, inventory, jobs, messages, profiles, streams, topics

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "kafka_source": streams.kafka_source,
    "message_value": messages.message_value,
    "json_decode": messages.json_decode,
    "decode_scalars": messages.decode_scalars,
    "decode_null": messages.decode_null,
    "decode_date": messages.decode_date,
    "decode_arrays": messages.decode_arrays,
    "decode_maps": messages.decode_maps,
    "decode_array_of_maps": messages.decode_array_of_maps,
    "decode_object": messages.decode_object,
    "decode_required": messages.decode_required,
    "sink_projection": messages.sink_projection,
    "json_encode": messages.json_encode,
    "encode_null": messages.encode_null,
    "encode_date": messages.encode_date,
    "encode_arrays": messages.encode_arrays,
    "encode_maps": messages.encode_maps,
    "sql_transform": messages.sql_transform_all,
    "json_tuple_expand": messages.json_tuple_expand,
    "udf_suffix": messages.udf_suffix,
    "udf_morefield": messages.udf_morefield,
    "udf_register": jobs.udf_register,
    "udf_return_types": jobs.udf_return_types,
    "udf_multi_arg": messages.udf_multi_arg,
    "http_request_build": http.http_request_build,
    "http_get_enrich": http.http_get_enrich,
    "http_post_form_enrich": http.http_post_form_enrich,
    "http_post_json_enrich": http.http_post_json_enrich,
    "microbatch_sql": streams.microbatch_sql,
    "stream_resume": topics.stream_resume,
    "kafka_sink": streams.kafka_sink,
    "console_sink": streams.console_sink,
    "producer_retry_dedup": topics.producer_retry_dedup,
    "late_message_report": topics.late_message_report,
    "consumer_lag": topics.consumer_lag,
    "offset_gap_audit": topics.offset_gap_audit,
    "profile_upsert": profiles.profile_upsert,
    "file_sink_by_batch": streams.file_sink_by_batch,
    "approx_distinct_names_hourly": topics.approx_distinct_names_hourly,
    "approx_age_percentiles": topics.approx_age_percentiles,
    "profile_activity_join": profiles.profile_activity_join,
    "replay_from_time": topics.replay_from_time,
    "decode_error_rate": topics.decode_error_rate,
    "sql_window": conformance.sql_window,
    "sql_time_bucket": conformance.sql_time_bucket,
    "sql_sort_limit": conformance.sql_sort_limit,
    "sql_set_ops": conformance.sql_set_ops,
    "sql_subquery": conformance.sql_subquery,
    "sql_scalar_functions": conformance.sql_scalar_functions,
    "sql_collection_functions": conformance.sql_collection_functions,
    "sql_project_filter": conformance.sql_project_filter,
    "sql_explode": conformance.sql_explode,
    "sql_equi_join": conformance.sql_equi_join,
    "sql_semi_anti_join": conformance.sql_semi_anti_join,
    "sql_theta_join": conformance.sql_theta_join,
    "sql_aggregate": conformance.sql_aggregate,
    "sql_distinct": conformance.sql_distinct,
    "sql_grouping_sets": conformance.sql_grouping_sets,
    "default_job_batch": jobs.default_job_batch,
    "default_job_stream": streams.default_job_stream,
    "bad_message_quarantine": messages.bad_message_quarantine,
    "job_spec_validation": jobs.job_spec_validation,
    "job_run": jobs.job_run,
    "profile_tag_job": jobs.profile_tag_job,
    "microbatch_name_counts": streams.microbatch_name_counts,
    "activity_items_job": jobs.activity_items_job,
    "activity_typed_job": jobs.activity_typed_job,
    "activity_user_totals_job": jobs.activity_user_totals_job,
    "sql_sliding_buckets": conformance.sql_sliding_buckets,
    "endpoint_health": http.endpoint_health,
    "undeclared_keys": messages.undeclared_keys,
    "activity_lookup_job": activity.activity_lookup,
    "activity_profile_asof_job": activity.activity_with_profile,
    "activity_sessions_job": activity.activity_sessions,
    "default_job_stream_restart": streams.default_job_restarted,
    "order_number_check_job": jobs.order_number_check_job,
    "replay_across_files": streams.replay_across_files,
    "strict_job_quarantine": jobs.strict_job_quarantine,
    "activity_profile_pairs": conformance.activity_profile_pairs,
    "profile_recent_ages": conformance.profile_recent_ages,
    "committed_resume_job": delivery.committed_resume,
    "sink_retry_job": delivery.items_job_retried,
    "activity_field_inventory": inventory.activity_fields,
    "distinct_names_trailing_day": topics.distinct_names_trailing,
    "user_channel_spend": activity.user_channel_spend,
    "capture_reconciliation_job": inventory.capture_differences,
    "item_count_chain_job": jobs.item_counts_chained,
}
