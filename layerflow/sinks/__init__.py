"""Writers: landing exports, message publishing, laid-out tables and the warehouse."""
