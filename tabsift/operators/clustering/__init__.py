"""k-means clustering: model fitting, cluster assignment, evaluation and downstream use."""

from tabsift.operators.clustering.kmeans import KMeans, measure, refit
from tabsift.operators.clustering.model import ClusterFit, ClusterModel

__all__ = ["ClusterFit", "ClusterModel", "KMeans", "measure", "refit"]
