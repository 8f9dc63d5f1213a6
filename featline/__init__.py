"""featline: point-in-time feature generation on Spark.

Given a log of facts ``(entity, attribute, value, time)`` and a spine of label
points ``(entity, label_time)``, featline builds one leak-free training row per
label by aggregating the entity's strictly earlier facts over calendar-month or
day lookback windows.  Everything is expressed as DataFrame operations so that
Catalyst plans and Spark runs the work at cluster scale.
"""

from featline.operators.spec import FeatureSpec, Window, parse_windows
from featline.operators.engine import point_in_time_features

__all__ = ["FeatureSpec", "Window", "parse_windows", "point_in_time_features"]
