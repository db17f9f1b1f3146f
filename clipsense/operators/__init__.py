"""DataFrame -> DataFrame operators of the comment-analytics pipeline."""
