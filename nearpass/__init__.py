"""nearpass: Spark jobs that find vessels passing dangerously close in position-report (AIS) data.

Raw reports are cleaned (parsing, validity rules, geofence, GPS-jump removal,
one report per vessel per 30 s), paired in space and time with a grid-keyed
self-join, scored per vessel pair, and ranked into incident records with the
tracks around them. Everything runs as DataFrame plans on Spark.
"""
