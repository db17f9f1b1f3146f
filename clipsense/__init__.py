"""clipsense: Spark jobs for video-comment analytics.

Turns raw comment, transcript and video captures (tables, landing files or a
message feed) into typed tables; scores comment sentiment with a lexicon, tags
watch-list terms, aggregates hourly windows by video, author and tag, finds each
video's top transcript phrases, keeps keyed serving tables current and answers
dashboard queries. Every operator takes and returns Spark DataFrames, so the same
code runs in batch and, where Spark allows, in Structured Streaming.
"""

__all__ = ["session"]
