"""Reports on the feed, the topic and the word lists."""
