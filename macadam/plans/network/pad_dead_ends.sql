SELECT src, dst FROM padded
