"""Demand segmentation: k-means over the monthly movement features.

Segments describe a product's sales pattern relative to other products (frequent small sales or
infrequent bulk sales). They inform replenishment; no KPI depends on them.
"""
