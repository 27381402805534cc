"""DataFrame-to-DataFrame operators: windows, rankings, detectors, scans."""
