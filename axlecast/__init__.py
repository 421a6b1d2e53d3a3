"""Forecast planned repairs of rail freight wagons with Apache Spark."""
