"""Rerunnable batch jobs that read deliveries and warehouse tables and write snapshots."""
