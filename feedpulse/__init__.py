"""feedpulse: activity and trend analytics for a social-network event feed, on Spark.

Raw firehose lines and event-topic messages are cleaned into posts and counted in
30-second event-time windows (events, words, hashtags, link domains). The stored
facts answer time-ranged dashboard reports. Every operator is a DataFrame to
DataFrame function that works on batch and streaming input alike.
"""

__version__ = "0.1.0"
