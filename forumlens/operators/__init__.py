"""The analyses: functions from export DataFrames to report DataFrames."""
