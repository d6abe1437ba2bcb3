"""Readers and writers: tables, log files, Kafka topics, JDBC and point stores."""
