"""The batch jobs, each a function of (spark, tables_folder) returning a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every batch job by name."""
    from feedpulse.plans import accounts, approx, both_jobs, counts, feed, index, offsets, topic, words

    return {
        "approx_delay_percentiles": topic.approx_delay_percentiles,
        "approx_distinct_users": approx.approx_distinct_users,
        "approx_distinct_words": approx.approx_distinct_words,
        "approx_top_words": approx.approx_top_words,
        "consumer_lag": offsets.consumer_lag,
        "decode_records": topic.decode_records,
        "decode_rejects": topic.decode_rejects,
        "distinct_posts": topic.distinct_posts,
        "end_to_end_job": both_jobs.end_to_end_job,
        "english_posts": topic.english_posts,
        "english_top_words": words.english_top_words,
        "event_delay_by_minute": topic.event_delay_by_minute,
        "event_type_counts": counts.event_type_counts,
        "events_throughput_report": topic.events_throughput_report,
        "feed_notice_counts": feed.feed_notice_counts,
        "feed_rate_per_minute": feed.feed_rate_per_minute,
        "feed_redeliveries": feed.feed_redeliveries,
        "feed_rejects": feed.feed_rejects,
        "frequent_word_counts": words.frequent_word_counts,
        "index_bulk_requests": index.index_bulk_requests,
        "index_cleanup": index.index_cleanup,
        "index_dedupe": index.index_dedupe,
        "index_language_counts": index.index_language_counts,
        "index_reconcile": index.index_reconcile,
        "influential_accounts": accounts.influential_accounts,
        "ingest_feed_to_topic": feed.ingest_feed_to_topic,
        "ingest_throughput_report": feed.ingest_throughput_report,
        "interrupted_batch_records": offsets.interrupted_batch_records,
        "language_counts": counts.language_counts,
        "language_counts_by_minute": counts.language_counts_by_minute,
        "language_counts_on_time": counts.language_counts_on_time,
        "late_records": topic.late_records,
        "partition_key_skew": topic.partition_key_skew,
        "post_language_counts": counts.post_language_counts,
        "posting_sessions": accounts.posting_sessions,
        "post_tokens": topic.post_tokens,
        "publish_top_words": words.publish_top_words,
        "replayed_batches": offsets.replayed_batches,
        "reply_conversations": topic.reply_conversations,
        "resume_offsets": offsets.resume_offsets,
        "rising_words": words.rising_words,
        "top_hashtags": words.top_hashtags,
        "top_languages_per_window": counts.top_languages_per_window,
        "top_posters_per_minute": counts.top_posters_per_minute,
        "top_words": words.top_words,
        "top_words_lists": words.top_words_lists,
        "top_words_messages_json": words.top_words_messages_json,
        "top_words_per_language": words.top_words_per_language,
        "topic_throughput_report": topic.topic_throughput_report,
        "typed_posts": topic.typed_posts,
        "upsert_index_counts": index.upsert_index_counts,
        "word_counts": words.word_counts,
    }
