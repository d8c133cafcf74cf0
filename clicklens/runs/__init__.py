"""Reports on Spark application runs, built from event logs to replace manual log inspection."""
