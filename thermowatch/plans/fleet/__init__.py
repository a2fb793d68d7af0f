"""Fleet summary reports by device, room and site."""
