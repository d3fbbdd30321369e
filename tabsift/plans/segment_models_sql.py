"""SQL equivalents of the training table jobs in :mod:`tabsift.plans.segment_models`."""

from tabsift.plans.shared_sql import SEGMENTED_CUSTOMERS

CLUSTER_AS_FEATURE = f"""
SELECT customer_id, gender, segment AS cluster, group_size, hair_color, transportation AS target
FROM {SEGMENTED_CUSTOMERS}
"""

CLUSTER_AS_TARGET = f"""
SELECT customer_id, gender, transportation, group_size, hair_color, segment AS target FROM {SEGMENTED_CUSTOMERS}
"""

CLUSTER_SEGMENTS = f"""
SELECT customer_id, segment, gender, transportation, group_size, hair_color FROM {SEGMENTED_CUSTOMERS}
"""
