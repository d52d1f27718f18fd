"""Jobs: the layer builds, the daily refresh and the reports over the layers.

Each public job function takes ``(spark, folder)``, where ``folder`` holds the
input tables, and returns a DataFrame.  Jobs that publish a layer write it
under a fresh folder of the warehouse (see :mod:`brewlake.session`) and
return the rows as read back from what they wrote.
"""
