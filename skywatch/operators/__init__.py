"""DataFrame -> DataFrame operators: cleaning, traffic statistics, training,
the Isolation Forest, anomaly scoring and the monitoring views."""
