"""ridelake: Spark-native ridership and weather analytics.

Loads delivered public-transport ridership files and hourly weather archive
responses, cleans them into a daily fact table and answers demand questions
(rain, heat and weekend effects, operator shares, trends and weekday profiles)
as DataFrame jobs that scale with the data.
"""

__version__ = "0.1.0"
