"""Sources: table scans, payload files, NetFlow v5 datagrams and syslog frames."""
