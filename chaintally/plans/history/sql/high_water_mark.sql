SELECT wallet, mark FROM marks
